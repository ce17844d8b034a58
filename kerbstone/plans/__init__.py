"""End-to-end batch jobs that read and write a landing folder or a warehouse."""
