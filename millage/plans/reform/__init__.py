"""Simulations of tax bills under alternative rates."""
