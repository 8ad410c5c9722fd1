"""Column helpers and reusable building blocks shared by the operators."""
