"""DataFrame-to-DataFrame building blocks.  Each function takes DataFrames
(raw listings, dimensions, facts) and returns a DataFrame; none reads or
writes storage, so they compose into larger plans that Catalyst optimises
as a whole."""
