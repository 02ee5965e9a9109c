"""Reports for the collection's dashboard and their published JSON documents."""
