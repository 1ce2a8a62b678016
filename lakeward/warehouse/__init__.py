"""Star schema loading: staging tables, slowly changing dimensions and facts."""
