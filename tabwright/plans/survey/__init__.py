"""Jobs for the student survey, whose responses arrive as raw text."""
