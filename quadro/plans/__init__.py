"""Domain jobs: staging, panels, serving tables, studies, graph, checks, releases."""
