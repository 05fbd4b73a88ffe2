"""Tests for the corpus operators. All texts, URLs and dialogues are synthetic."""
