"""Training of classifier heads on the features of a frozen backbone."""
