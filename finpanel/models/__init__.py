"""Trainable models: preprocessing, classifiers, forecasting and recurrent networks."""
