"""Scaling, projection, clustering, classification and regression. Only model-sized results are collected."""
