"""Predict the forest cover type of land plots with decision trees and random forests."""
