"""Community analyses: engagement, vocabulary and the spread of content between communities."""
