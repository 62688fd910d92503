"""Hand-written examples of web page content and boilerplate, used to bootstrap the line and page models."""

CONTENT = """\
The council voted on Tuesday to rebuild the footbridge, which has been closed since the flood of last spring.
Engineers found that two of its three piers had shifted, and that a repair would cost nearly as much as a new span.
"We had hoped to keep the old ironwork," the mayor said, "but it would not have lasted another ten winters."
Work is due to start in March.
Sourdough rises slowly because wild yeast works best in a cool kitchen, so the dough is usually left overnight.
Fold it every half hour until it holds its shape, then cover the bowl and put it somewhere out of the sun.
Why does this matter?
A policy that lapses for non-payment can often be reinstated, provided that no loss has occurred in the meantime.
In 1907 the line was extended by 42 kilometres to the coast, and within five years it carried 300,000 passengers.
Prices rose by 4% over the year, while the average weekly wage went from $610 to $655.
The study followed two groups of patients for eighteen months and found no difference in how often they fell ill.
She shut the gate, looked once more at the empty field, and walked back along the river without saying a word.
It was the last time they met.
Most of the island is covered by low heath, although a few stands of birch survive in the sheltered valleys.
To install the program, unpack the archive into an empty folder and follow the steps in the next section.
The function returns an empty list if no record matches; it never raises an error for a missing key.
Three things decide how long a battery lasts: its temperature, the depth of each discharge, and its age.
Critics were divided at first, but the novel has never been out of print and is now read in many schools.
What a match it was! The visitors scored twice in the final minutes and took the cup home.
Der Zug erreichte die Stadt erst am späten Abend, weil ein Baum auf die Strecke gefallen war.
Le musée rouvrira ses portes au printemps, après deux années de travaux dans l'aile principale.
La cosecha de este año fue menor de lo esperado, aunque la calidad de la uva resultó excelente.
The results are shown below, and the method is described at greater length in the appendix.
Nobody knows who built the wall, or why it stops so suddenly at the top of the hill.""".splitlines()

BOILERPLATE = """\
Home | News | Sport | Weather | Contact us
Home > Products > Garden > Tools
Skip to main content
Menu
Search
Sign in
Log in or sign up
About us
Privacy policy | Terms of use | Site map
We use cookies to improve your experience. By continuing you accept our cookie policy.
Accept all cookies
Copyright 2019 Example Media. All rights reserved.
© Example Ltd
Subscribe to our newsletter
Follow us
Share this article
Click here to read more
Read more >>
Advertisement
Please enable JavaScript to view this page.
<< Previous 1 2 3 4 5 Next >>
Related posts
Back to top
12 comments
Tags: travel / food / city / weekend
Add to basket
BUY NOW!!! BEST PRICES!!! FREE DELIVERY!!!
*** SPECIAL OFFER *** $$$ SAVE 70% $$$
#deals #sale #shopping #follow #win
==========
[edit] [history] [print]
cheap cheap cheap flights flights flights hotels hotels hotels""".splitlines()
