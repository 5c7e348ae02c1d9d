"""Business plans composed from the sources, functions and relational cores."""
