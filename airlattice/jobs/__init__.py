"""Batch jobs that modify a workspace. Each can be interrupted at any point and safely rerun."""
