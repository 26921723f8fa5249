"""Web shop orders, catalogue, people and clickstream."""
