"""Jobs that export the documents and folders loaded by a map page."""
