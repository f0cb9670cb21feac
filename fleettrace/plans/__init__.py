"""End-to-end jobs: the batch chain and one function per published query."""
