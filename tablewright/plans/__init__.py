"""Table specs, templates, SQL text and the runner that builds them."""
