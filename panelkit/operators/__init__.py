"""DataFrame-to-DataFrame operators over wide and long panels."""
