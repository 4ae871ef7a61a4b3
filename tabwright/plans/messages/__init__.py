"""Jobs for short text message processing and spam filtering."""
