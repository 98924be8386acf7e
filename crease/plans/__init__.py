"""Reports, views and analytics, each a ``DataFrame -> DataFrame`` function."""
