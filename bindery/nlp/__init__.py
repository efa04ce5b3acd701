"""NLP components. Models are stored as tables, and word-level processing runs once per distinct word."""
