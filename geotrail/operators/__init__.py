"""DataFrame -> DataFrame transforms. None of them collects or prints."""
