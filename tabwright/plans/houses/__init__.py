"""Jobs for the house sale price dataset."""
