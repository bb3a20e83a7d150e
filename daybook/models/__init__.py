"""Predictive models, each trained on earlier data and evaluated on later data."""
