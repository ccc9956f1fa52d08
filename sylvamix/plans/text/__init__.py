"""Term extraction, TF-IDF, topic modelling and similarity search for wiki pages and plain text."""
