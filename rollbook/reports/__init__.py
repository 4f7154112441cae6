"""Reports over the stored tables: listings, headcounts and student progression."""
