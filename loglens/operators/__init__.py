"""DataFrame operators: parsing, quality, reports, words, clustering, sketches."""
