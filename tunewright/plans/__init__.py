"""Multi-job pipelines that can be interrupted at any point and resumed."""
