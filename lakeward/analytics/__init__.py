"""Hospital analytics: reports, dashboard metrics and two predictive models."""
