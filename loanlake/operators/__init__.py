"""DataFrame transformations for column rules, links, archives and loan histories."""
