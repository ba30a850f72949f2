"""Jobs: read raw tables, run the transforms, write and return the results."""
