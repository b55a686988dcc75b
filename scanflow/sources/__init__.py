"""Readers for the image tree, encoded images and message lines."""
