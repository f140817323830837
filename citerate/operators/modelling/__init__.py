"""Fitting, scoring and explaining ensembles of regression trees."""
