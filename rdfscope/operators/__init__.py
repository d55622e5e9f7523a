"""DataFrame operators over triples: filters, profiles, structure, graph, sorting."""
