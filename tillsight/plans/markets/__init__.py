"""City-level market analysis: demand, competition and relationships between cities."""
