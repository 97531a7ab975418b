"""DataFrame operators of the profile jobs."""
