"""The job run log and the platform health metrics derived from it. All timestamps are UTC."""
