"""The reports as DataFrame plans, with reference SQL for their checks."""
