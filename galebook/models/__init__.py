"""Fitted models: forecast calibration, outturn and order prediction, clustering and scoring."""
