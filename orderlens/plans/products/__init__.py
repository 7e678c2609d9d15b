"""Product analyses: declined value by product and products frequently ordered together."""
