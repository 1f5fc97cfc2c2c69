"""Resolve what visitors searched for or opened to lots and bills."""
