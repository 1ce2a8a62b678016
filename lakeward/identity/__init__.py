"""Entity resolution for people registered under multiple patient ids."""
