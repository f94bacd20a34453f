"""Named jobs over a folder of input tables, reports and written outputs."""
