"""Jobs that compose the operators, configured by a recipe that defines each column's role."""
