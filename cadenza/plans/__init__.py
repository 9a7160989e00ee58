"""The jobs: catalogue questions, directory reads and changes, integrity audits, maintenance and analytics."""
