"""Stateful jobs that track each portfolio's cash and best signal across runs."""
