"""Jobs over a data folder: flight history reports, live feeds, models and loads, graphs, and
versioned table replacement."""
