"""Transformations that build the five dimensions and two fact tables from the staged exports."""
