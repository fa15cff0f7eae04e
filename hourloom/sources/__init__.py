"""Inputs: raw tables, CSV drop files and weather responses."""
