"""Table operators over interactions, similarities and graphs."""
