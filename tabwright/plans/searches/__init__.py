"""Jobs for the hotel search log, where each row is an impression: one hotel shown in one search."""
