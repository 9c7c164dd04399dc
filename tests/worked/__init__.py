"""Small synthetic databases with hand-computed expected results for each job."""
