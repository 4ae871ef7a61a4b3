"""Jobs for ship passenger analysis and survival prediction."""
