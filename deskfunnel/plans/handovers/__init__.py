"""Graph analysis of order handovers between agents."""
