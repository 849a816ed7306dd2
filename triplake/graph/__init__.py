"""Graph analytics on trips between zones: PageRank, fastest paths and community detection."""
