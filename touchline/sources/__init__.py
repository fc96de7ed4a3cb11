"""Inputs and outputs: raw CSV uploads and saved report folders."""
