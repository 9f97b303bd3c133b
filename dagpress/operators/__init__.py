"""DataFrame -> DataFrame operators over deduplicated journal objects."""
