"""Tests for the carelake package."""
