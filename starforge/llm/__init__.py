"""Jobs that prepare text for training language models, each a Spark plan over a document table."""
