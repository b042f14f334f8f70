"""Read queries over the shop tables, each answered for all entities at once."""
