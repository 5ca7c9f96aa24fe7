"""Writers of the chain's tables and files: the keyed gold table with its
change feed, JSON-lines exports and the topic publisher."""
