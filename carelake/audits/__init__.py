"""Data-quality audits for values lost during cleaning and issues that cleaning does not catch."""
