"""Schema-agnostic data profiling: descriptive statistics without validation rules."""
