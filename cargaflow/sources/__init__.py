"""Sources: stored tables, file listings, decoded workbooks and PDFs, HTML pages, fetches."""
