SELECT * FROM typed_residents WHERE acuity_score < 1 OR acuity_score > 10
