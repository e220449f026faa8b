"""Table-level jobs: bronze, silver and gold loads, bookmarks and reports."""
