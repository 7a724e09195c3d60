"""Inputs: log lines, the IP range file, the board list and the log topic."""
